SELECT * FROM flatten_filings WHERE filing_date IS NOT NULL
