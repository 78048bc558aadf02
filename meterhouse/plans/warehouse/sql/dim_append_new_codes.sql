-- A code is stored in the first year that has it, if it is above all codes of the years before.
WITH seen AS (
    SELECT DISTINCT source_file[17:20]::INTEGER AS loaded_year,
        unnest(['vendor', 'rate_code', 'payment_type']) AS dimension,
        unnest([vendorid, ratecodeid, payment_type]) AS code
    FROM yellow_trips
)
SELECT dimension, code, loaded_year
FROM seen
WHERE code IS NOT NULL
    AND dimension IN (
        SELECT dimension FROM seen WHERE code IS NOT NULL AND loaded_year = (SELECT min(loaded_year) FROM seen))
    AND NOT EXISTS (
        SELECT 1 FROM seen AS earlier
        WHERE earlier.dimension = seen.dimension AND earlier.loaded_year < seen.loaded_year
            AND earlier.code >= seen.code)
