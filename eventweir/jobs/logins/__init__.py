"""Login abuse detection: repeated failures, account takeovers and abuse rings."""
