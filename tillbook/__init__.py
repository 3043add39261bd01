"""PySpark jobs for quality-gated daily reporting on a retail star schema.

`tillbook.plans` contains the daily job: extract, quality gate, summarize, publish. It is built from
the table-agnostic `functions`, `operators` and `sources` packages. The other packages validate,
maintain and analyse the same data; see the README for an overview.
"""
