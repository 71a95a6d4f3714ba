-- The streamed fact table equals the clean facts of the whole extract.
SELECT * FROM {{clean_annual_facts}}
