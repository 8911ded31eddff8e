-- Distinct ids of the validation cohort, any agency.
SELECT DISTINCT id FROM vehicles_validation WHERE id IS NOT NULL
