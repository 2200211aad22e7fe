"""Jobs for orders, payments and payment provider receipts."""
