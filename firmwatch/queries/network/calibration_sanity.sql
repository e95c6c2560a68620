SELECT count(DISTINCT officer_id) FILTER (company_number IS NOT NULL) AS sample_active_directors,
       count(DISTINCT officer_id) FILTER (total_companies IS NOT NULL) AS directors_in_appt_history,
       count(DISTINCT officer_id) FILTER (company_number IS NOT NULL AND total_companies IS NOT NULL)
           AS assessed_directors,
       count(DISTINCT company_number) FILTER (total_companies IS NOT NULL) AS assessable_companies
FROM serving_rows
FULL JOIN officer_portfolios USING (officer_id)
