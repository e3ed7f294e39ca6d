"""Post-load enrichment: company types, normalized regions and tender statistics."""
