"""churnlens: customer-churn analytics for subscription businesses on Apache Spark.

The package profiles and cleans five raw exports (subscribers, meal plans,
subscriptions, deliveries, complaints), rolls them up into one labelled feature
row per customer, trains and evaluates churn models with MLlib, and ranks
customers by churn risk. Every job is a DataFrame plan: Spark partitions,
shuffles and optimizes the work; the driver only sees small scalars.

Layout:
    sources    declared schemas, Parquet/CSV readers, versioned table store
    functions  column expressions (parsing, dates, labels, names)
    operators  reusable DataFrame operators (cleaning, profiling, ordered scans,
               exact curve areas, interval merging, hash splits)
    plans      the business jobs (features, base table, reports, models)
    streaming  Structured Streaming versions of the incremental jobs
    jobs       one function per registered job, taking (spark, data_dir)
"""

__version__ = "0.1.0"
