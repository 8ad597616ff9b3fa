WITH RECURSIVE entries AS (
    SELECT record_number,
           [nullif(translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            FOR value IN [email, postal_code, street_address]] AS contact
    FROM {{register_entries}}
    WHERE record_number IS NOT NULL
), links AS (
    SELECT a.record_number AS site, b.record_number AS other
    FROM entries a JOIN entries b ON a.contact[1] = b.contact[1]
    UNION
    SELECT a.record_number, b.record_number
    FROM entries a JOIN entries b ON a.contact[2] = b.contact[2] AND a.contact[3] = b.contact[3]
), reach(record_number, site) AS (
    SELECT record_number, record_number FROM entries
    UNION
    SELECT record_number, other FROM reach JOIN links USING (site)
), grouped AS (
    SELECT record_number, min(site) AS group_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT record_number) AS site_count, count(*) AS meter_count
    FROM grouped JOIN entries USING (record_number)
    GROUP BY ALL
)
SELECT * FROM grouped JOIN sizes USING (group_id)
