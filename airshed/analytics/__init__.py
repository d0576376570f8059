"""DataFrame transformations that compute the dashboard metrics, without rounding.

``readings`` holds typed sensor rows and ``station_hours`` holds typed hourly rows from each site's
main station. Both may come directly from cleaning, from the light loads or from Silver tables.
"""
