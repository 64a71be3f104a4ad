"""Data quality audits for records dropped or masked by cleansing, joins and upserts."""
