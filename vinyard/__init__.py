"""vinyard: Spark-native preparation and price modelling of vehicle sales.

The package turns a raw dealer-listing feed and state title registrations into
verified sales, model-ready feature tables and price models, as DataFrame jobs
that run the same way on a laptop and on a large cluster.

Layout:
    sources/    typed readers and writers, and the stage store
    functions/  column expressions (parsing, recoding, keys, similarity)
    operators/  DataFrame operators (dedup, cleaning rules, joins, profiles,
                sampling, fitted encoders, models, evaluation, text, dealers)
    plans/      the jobs, one function per query, composed on a stage pipeline
    streaming/  incremental versions of the ingest and dedup jobs
"""

__version__ = "0.1.0"
