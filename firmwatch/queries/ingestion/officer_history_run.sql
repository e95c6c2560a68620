SELECT officer_id, stored.officer_name, stored.total_results, item_count, stored.pages_complete, false AS is_new
FROM officer_appointments AS stored
JOIN page_completeness USING (officer_id)
UNION ALL
SELECT officer_id, officer_name, total, fetched, total IS NULL OR fetched >= total, true
FROM (SELECT officer_id, max(total_results) FILTER (start_index = 0) AS total, sum(len(items))::BIGINT AS fetched
      FROM chained_pages
      GROUP BY officer_id)
JOIN pending_officers USING (officer_id)
