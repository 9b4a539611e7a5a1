"""The ports' ingest boxes as plain SQL over the ``ports`` table.

Tests run it in an independent SQL engine to check ``spatial.port_boxes``.
"""

# Ingest box of each port: radius plus a 10 km buffer, 6 decimals, ties to even.
PORT_BOXES_SQL = """
SELECT port_code,
       round_even(lat - (radius_km + 10) / 111, 6) AS min_lat,
       round_even(lat + (radius_km + 10) / 111, 6) AS max_lat,
       round_even(lon - (radius_km + 10) / (111 * cos(radians(lat))), 6) AS min_lon,
       round_even(lon + (radius_km + 10) / (111 * cos(radians(lat))), 6) AS max_lon
FROM ports
"""
