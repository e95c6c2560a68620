"""Train/holdout split of companies."""

# Holds out 25% of companies by a hash of the company number, so the split is the same for every run and model.
IS_HELD_OUT = "left(md5(company_number), 1) IN ('0', '1', '2', '3')"
