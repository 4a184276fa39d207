"""Table transforms: cleaning, label checks, joins, pricing, paysheets, sampling."""
