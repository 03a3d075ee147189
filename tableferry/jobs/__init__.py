"""Built-in jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs never modify their inputs. Any output is written to a new directory: see ``outputs.new_output_path``.
"""

from importlib import resources


def get_equivalent_sql(job_name: str) -> str:
    """Return the DuckDB query that produces the same rows as the job from its input tables."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )


def list_jobs_with_sql() -> list[str]:
    """List the names of the jobs that have an equivalent SQL query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in resources.files(__name__).joinpath("sql").iterdir()
    )
