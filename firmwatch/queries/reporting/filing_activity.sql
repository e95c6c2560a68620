SELECT *, (sum(filings) OVER (
    PARTITION BY filing_category, risk_tier ORDER BY filing_month RANGE INTERVAL 11 MONTH PRECEDING
))::BIGINT AS trailing_filings
FROM (SELECT date_trunc('month', filing_date)::DATE AS filing_month,
             coalesce(filing_category, '(none)') AS filing_category, risk_tier,
             count(*) AS filings, count(DISTINCT company_number) AS companies
      FROM fact_filing
      JOIN risk_fact_build USING (company_number)
      GROUP BY 1, 2, 3)
