"""SparkSession builders tuned for this library. The library also works with any other session."""

from pyspark.sql import SparkSession


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder that leaves master, memory and shuffle partitions to the deployment."""
    # Capturing the Python call site of every expression slows down building large query plans.
    return SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )


def local_session_builder(app_name: str, cores: int) -> SparkSession.Builder:
    """Return a builder configured for local mode."""
    return (
        session_builder(app_name)
        .master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Training sends many short tasks to Python workers; TCP adds up to 40 ms to each.
        .config("spark.python.unix.domain.socket.enabled", "true")
    )
