"""Early product success analytics on Spark: from raw reviews to a ranked list of launches."""

__version__ = "0.1.0"
