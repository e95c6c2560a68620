SELECT directors_flagged AS flagged, directors AS base
FROM threshold_sweep
WHERE definition = 'insolvent' AND threshold = 3 AND min_percent = 0
