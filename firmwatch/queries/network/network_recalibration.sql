SELECT sample_active_directors, directors_in_appt_history, assessed_directors,
       v1.flagged AS v1_flagged, v1.pct AS v1_pct, v2.flagged AS v2_flagged, strict.flagged AS insolvent_only_flagged,
       high AS v3_high, medium AS v3_medium, total_flagged AS v3_flagged,
       boards.assessable_companies, boards.v1_flagged AS companies_v1, boards.v3_high AS companies_v3_high,
       boards.v3_medium AS companies_v3_medium, boards.v3_flagged AS companies_v3
FROM calibration_sanity
POSITIONAL JOIN naive_rule_rate AS v1
POSITIONAL JOIN ratio_rule_rate AS v2
POSITIONAL JOIN insolvent_rule_rate AS strict
POSITIONAL JOIN final_rule_bands
POSITIONAL JOIN company_rule_comparison AS boards
