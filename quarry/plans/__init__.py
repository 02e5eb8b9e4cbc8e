"""Complete jobs: ``job(spark, root)`` reads the tables under ``root``.

Each job returns its result as a DataFrame.  Jobs whose purpose includes side
outputs (saved models, quarantine tables, outboxes, stream state) write them
under :func:`quarry.session.job_dir`, keyed by job name and input folder.
"""
