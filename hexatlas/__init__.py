"""hexatlas: hex-grid overlay analytics on Spark.

The library answers questions of the form "how much of this region is
protected, at which level, by whom, and how rich or vulnerable is it?" by
turning every spatial relation into an equi-join on hexagonal grid cell ids.

Layout:

* ``sources``   declared-schema readers for the input tables and the sinks
                that write extracts (Parquet, CSV, JSON records, JSON array).
* ``functions`` Column-expression helpers that stay inside the JVM: WKT
                parsing, the inverse Albers projection, hex-grid geometry,
                cell-id bit operations, class bins and colour palettes.
* ``operators`` DataFrame -> DataFrame jobs: the overlay, summaries,
                selections, box statistics, coverage, polyfill, fine cells,
                land-purchase versioning.
* ``plans``     ready-made queries of ``(spark, base_dir, ...)`` that read the
                tables and compose operators.
* ``streaming`` incremental ingest of land-purchase deliveries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
