"""Stock reports, risk scores and historical plans."""
