"""Business reports on brands, receipts and shoppers."""
