"""recontab: reconcile and clean headerless table extracts with Spark.

Two deliveries of one table (a source export and its migrated copy) arrive as
raw lines.  The library decodes them, numbers their rows, cleans the cells the
same way on both sides and answers, as DataFrames: do the two copies have the
same shape, which rows of each appear in the other, how much is duplicated and
how similar they are.  It also provides the file-cleaning jobs such checks
need (duplicate-line removal, field removal, mojibake repair) and streaming
versions of the ingest and matching steps.

Layout:
  functions/  column expressions (whitespace, canonical text, numbers, digests,
              mojibake repair)
  sources/    readers: the numbered lines store, delimited and CSV scans,
              raw-file ingest, file manifests; writers for text outputs
  operators/  DataFrame -> DataFrame operators (preparation, matching,
              metrics, line tools, profiles, file checks, estimates)
  plans/      end-to-end jobs that read the tables from a folder
  streaming/  Structured Streaming jobs over arriving lines
"""
