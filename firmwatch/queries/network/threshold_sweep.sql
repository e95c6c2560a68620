SELECT definition, threshold::INT AS threshold, min_percent,
       count(DISTINCT officer_id) FILTER (flagged) AS directors_flagged, count(DISTINCT officer_id) AS directors,
       count(DISTINCT company_number) FILTER (flagged) AS companies_flagged, count(DISTINCT company_number) AS companies
FROM (SELECT *, if(definition = 'adverse', adverse_companies, insolvent_companies) AS counted,
             counted >= threshold AND 100 * counted >= min_percent * total_companies AS flagged
      FROM (SELECT *, unnest([0, 25, 50, 75]) AS min_percent
            FROM (SELECT unnest(['adverse', 'insolvent']) AS definition, range AS threshold FROM range(1, 21)))
      LEFT JOIN (SELECT * FROM calibration_profile JOIN serving_rows USING (officer_id)) ON true)
GROUP BY ALL
