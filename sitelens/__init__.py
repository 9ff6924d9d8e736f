"""sitelens: location and staffing analytics on Spark.

The library turns landed tables of healthcare sites, work shifts, job offers,
BI-tool fetches and geocoder responses into cleaned sites, coordinate quality
reports, merged coordinate corrections, per-site activity roll-ups and
map-ready nested markers. Every operator is a DataFrame -> DataFrame function
built from Spark's own column expressions, so Catalyst plans it and Tungsten
runs it; the only Python on executors is the live geocoder call.
"""

__version__ = "0.1.0"
