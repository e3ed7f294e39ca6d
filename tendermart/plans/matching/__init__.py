"""Entity resolution for companies and buyers across name variants."""
