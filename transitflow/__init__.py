"""transitflow: public-transit feed analytics as Spark DataFrame jobs.

The package turns archived vehicle-tracking feed responses into typed route, stop,
schedule and reading tables, keeps them current with keyed upserts and retention,
builds the stop-connection and transit-graph tables, cuts GPS readings into trips,
estimates stop passing times and reports on fleet activity and data quality.

Layout:

* ``sources``   -- table and landing-feed scans with declared schemas.
* ``functions`` -- reusable column expressions (distances, stop nodes, JSON leaves).
* ``operators`` -- DataFrame-to-DataFrame transformations.
* ``plans``     -- table-building jobs and ready-made queries over a table folder.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["schemas", "session"]
