"""Apache Spark pipelines that turn raw taxi trip files into validated reporting tables."""

__version__ = "0.1.0"
