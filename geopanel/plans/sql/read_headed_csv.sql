-- Clean facts read back from CSV are the clean facts.
SELECT * FROM {{clean_annual_facts}}
