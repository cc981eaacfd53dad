-- Base name and type when the last single-space word is a listed type.
WITH w AS (SELECT org_unit_id, name, string_split(name, ' ') AS words FROM org_units)
SELECT org_unit_id,
       CASE WHEN words[-1] IN ('MCHP', 'CHP', 'CHC', 'Hospital', 'Clinic')
            THEN array_to_string(words[1:len(words) - 1], ' ') ELSE name END AS fac_name,
       CASE WHEN words[-1] IN ('MCHP', 'CHP', 'CHC', 'Hospital', 'Clinic') THEN words[-1] END AS fac_type
FROM w
