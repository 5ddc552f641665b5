"""Table-level jobs: each reads a folder of backfill tables and returns a DataFrame.

``reports`` holds read-only reports and checks; ``backfill`` holds the jobs that write
(ingest, de-duplicate, build, repair, resolve identities, commit, clone).
"""
