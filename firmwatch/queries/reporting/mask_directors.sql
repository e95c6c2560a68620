SELECT 'DIR-' || upper(md5(officer_id || 'test-salt')[:8]) AS director, * EXCLUDE (officer_id, officer_name)
FROM director_network_risk
