"""marquee: film-rental analytics and reporting on Spark.

The package turns a film-rental store's nine extracts (films, categories,
copies, rentals, payments, members, actors and staff) into business reports,
data-quality checks, derived relations (live views, durable snapshots,
session tables), streaming jobs and exports, all as Spark DataFrame plans.

Layout:

* ``marquee.sources``   -- declared schemas, table loading, JDBC reads, ingest.
* ``marquee.functions`` -- column expressions that carry text and NULL rules.
* ``marquee.operators`` -- reusable DataFrame operators (ranking, above-mean
  selection, deduplication, global numbering, sketches, graphs).
* ``marquee.plans``     -- the reports and jobs built from those operators.
* ``marquee.streaming`` -- Structured Streaming versions of the running reports.
* ``marquee.jobs``      -- one ``(spark, root) -> DataFrame`` entry point per job.
"""

__all__ = ["jobs"]
