"""costindex: household price, income and purchasing-power analytics on Spark.

The package turns landed survey reply documents and survey catalogs into a
typed observation table, builds item hierarchies, matches spending and price
classifications, assembles a dense category x household-group x year panel and
chains spending-weighted indices per group.  Everything is expressed as
DataFrame transformations so that Catalyst and adaptive execution plan the
work; nothing passes whole through the driver.

Layout:
    sources/    readers and writers for the survey tables and lookup files
    functions/  column expressions (text cleaning, number coercion, codes)
    operators/  reusable table operators (ordered scans, checks, joins)
    plans/      the jobs: catalog, ingest, outline, panel, indices, report,
                matching
    streaming/  incremental observation load with Structured Streaming
    queries.py  one (spark, data_dir) entry function per published query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
