SELECT * EXCLUDE (doc_url) FROM filing_items
