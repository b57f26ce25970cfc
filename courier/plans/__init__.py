"""Runnable jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the archive tables as ``<name>.parquet``. Jobs that
publish tables write them under a fresh folder in the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns, when one is written.

    The SQL reads the archive tables as views named after them. It is a test of
    the Spark job, not a second implementation used at run time.
    """
    path = resources.files(__name__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
