SELECT * EXCLUDE (officer_name) FROM officer_portfolios SEMI JOIN serving_rows USING (officer_id)
