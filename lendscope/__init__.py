"""Credit-risk analytics on Spark: score a lender's loans and assign them to risk bands."""

__version__ = "0.1.0"
