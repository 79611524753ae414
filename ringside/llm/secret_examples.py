"""Synthetic sentences with and without secrets, used to train a scanner before reviewed findings are available.

All values are randomly generated in common formats. None is a real credential.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits

# Config keys that do and do not hold credentials, and common placeholder values.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase db_password secret client_secret secret_key secretKey token auth_token"
    " access_token accessToken api_key apikey x-api-key access_key private_key key auth credentials"
).split()
_NON_SECRET_NAMES = (
    "id request_id user name host path file version commit checksum sha256 etag color date license url type title"
    " phone email order timeout note status max_tokens License-Identifier"
).split()
_PLACEHOLDERS = (
    "[SECRET] [REDACTED] ******** xxxxxxxxxxxx ${API_TOKEN} $PASSWORD {{secret}} YOUR_KEY_HERE required undefined"
    " os.environ getpass() self.token string optional str null None true false yes no missing invalid expired"
).split()
# Suffixes that turn a credential name into the name of a non-secret setting.
_SECRET_METADATA_SUFFIXES = "_type _length _name _file _policy _expiry".split()
# Token prefixes of widely used services.
_TOKEN_PREFIXES = (
    "ghp_ gho_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza hf_ npm_ pypi- SG.".split()
)


def generate_synthetic_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, int, int]]:
    """Yield (text, secret start, secret end) tuples. The range is empty for texts without a secret."""
    generator = _SentenceGenerator(seed)
    for _ in range(count):
        is_secret = generator.random() < 0.35
        prefix, value, suffix = (
            generator.secret() if is_secret else generator.look_alike()
        )
        before = generator.prose() + prefix
        after = (
            suffix
            + generator.choice([" ", " ", "\n", ". ", ", ", ": ", "!! ", "*** "])
            + generator.prose()
        )
        yield before + value + after, len(before), len(before) + len(value) * is_secret


class _SentenceGenerator(random.Random):
    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        return self.drawn("aeeiounrsth" * 3 + ascii_lowercase, 2, 10)

    def prose(self) -> str:
        case, sep = self.choice([str, str, str, str.title, str.upper]), self.choice(
            [" "] * 12 + [" | ", "!! ", "### "]
        )
        endings = self.choices(
            ["", ",", ".", ".\n", "é"],
            [12, 2, 2, 1, 1],
            k=self.choice([0, 1, 4, 4, 4, 4]),
        )
        return "".join(case(self.word()) + ending + sep for ending in endings)

    def assignment(self, names: list[str]) -> tuple[str, str]:
        name = self.choice([str, str, str.upper, str.title])(self.choice(names))
        quote = self.choice(["", "", '"', "'"])
        return (
            self.choice(
                [f"{name} = ", f"{name}=", f"{name}: ", f'"{name}": ', f"--{name}="]
            )
            + quote,
            quote,
        )

    def token(self) -> str:
        return self.choice(
            [
                self.choice(_TOKEN_PREFIXES) + self.drawn(_ALPHANUMERIC, 20, 48),
                self.choice(_TOKEN_PREFIXES)
                + f"{self.drawn(digits, 10, 13)}-{self.drawn(_ALPHANUMERIC, 20, 30)}",
                self.choice(["AKIA", "ASIA"])
                + self.drawn(ascii_uppercase + digits, 16, 16),
                self.drawn(_ALPHANUMERIC + self.choice(["", "+/", "-_"]), 24, 88)
                + self.choice(["", "", "=", "=="]),
                ".".join(
                    prefix + self.drawn(_ALPHANUMERIC + "-_", 16, 44)
                    for prefix in ("eyJ", "eyJ", "")
                ),
            ]
        )

    def password(self) -> str:
        return self.choice(
            [
                self.drawn(_ALPHANUMERIC + self.choice(["", "!#$%^&*?~" * 2]), 8, 24),
                self.choice([str, str.title])(
                    "".join(self.word() for _ in range(self.randint(1, 4)))
                ),
                self.drawn(_ALPHANUMERIC, 1, 8)
                + self.choice("@@@,;:<>")
                + self.drawn(_ALPHANUMERIC, 2, 12),
                self.drawn(digits, 4, 8),
                self.choice([str, str.title])(self.word())
                + self.drawn(digits, 2, 4)
                + self.drawn("!#$%*?", 0, 2),
                self.choice([str, str, str.upper])(self.drawn(_HEX, 16, 64)),
                str(uuid.UUID(int=self.getrandbits(128))),
            ]
        )

    def secret(self) -> tuple[str, str, str]:
        prefix, suffix = self.assignment(_SECRET_NAMES)
        url_parts = (
            f"{self.choice(['https', 'postgres', 'redis', 'ftp'])}://{self.word()}:",
            f"@{self.word()}.example",
        )
        if suffix and self.random() < 0.1:
            return (
                prefix,
                " ".join(self.word() for _ in range(self.randint(2, 5))),
                suffix,
            )
        return self.choice(
            [
                (prefix, self.token(), suffix),
                (prefix, self.password(), suffix),
                (prefix, self.password(), suffix),
                (prefix, self.choice([str, str.title])(self.word()), suffix),
                (url_parts[0], self.password(), url_parts[1]),
                (
                    self.choice(["Authorization: Bearer ", "Basic ", ""]),
                    self.token(),
                    "",
                ),
                ("", self.token(), ""),
            ]
        )

    def harmless(self) -> str:
        words = [self.word() for _ in range(self.randint(2, 4))]
        numbers = [self.randint(0, 255) for _ in range(4)]
        cased = [
            self.choice([str, str.title, str.title, str.upper])(word) for word in words
        ]
        date = (
            f"20{numbers[0] % 40:02}-{numbers[1] % 12 + 1:02}-{numbers[2] % 28 + 1:02}"
        )
        values = [
            self.choice("_-./").join(words)
            + self.choice(["", "", str(numbers[0]), ".html", "_v2"]),
            self.choice("_--./").join(cased),
            words[0]
            + "".join(map(str.title, words[1:]))
            + self.choice(["", "", "64", "2"]),
            f"{words[0]}{words[1]}.{numbers[0]}@{words[-1]}{numbers[1] % 10}.example.com",
            f"https://{words[0]}.example.org/{'/'.join(words[1:])}/{numbers[0]}",
            ".".join(map(str, numbers)),
            f"{cased[0]}-{numbers[0] % 9}.{numbers[1] % 20}",
            f"{words[0].upper()[:4]}-{words[1].upper()[:2]}-{numbers[0] % 9}.0-{cased[-1]}",
            self.choice(["", "+"])
            + self.choice(["-", ".", ""]).join(
                self.drawn(digits, 2, 5) for _ in numbers
            ),
            self.drawn(digits, 8, 20),
            f"{date}T{numbers[3] % 24:02}:30:00Z",
            str(uuid.UUID(int=self.getrandbits(128))),
            self.drawn(_HEX, 7, 64),
        ]
        return self.choice([str] * 7 + [str.upper])(self.choice(values))

    def look_alike(self) -> tuple[str, str, str]:
        if self.random() < 0.55:
            return "", self.harmless(), ""
        if self.random() < 0.1:
            prefix, suffix = self.assignment(
                [self.choice(_SECRET_NAMES) + self.choice(_SECRET_METADATA_SUFFIXES)]
            )
            return (
                prefix,
                self.choice(
                    [self.word(), self.word().title(), self.drawn(digits, 1, 4)]
                ),
                suffix,
            )
        is_placeholder = self.random() < 0.2
        prefix, suffix = self.assignment(
            _SECRET_NAMES if is_placeholder else _NON_SECRET_NAMES
        )
        return (
            prefix,
            self.choice(_PLACEHOLDERS) if is_placeholder else self.harmless(),
            suffix,
        )
