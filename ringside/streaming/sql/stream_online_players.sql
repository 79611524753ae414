-- uses: server_occupancy
FROM server_occupancy
