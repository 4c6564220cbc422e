-- Register lines with their texts stripped, empty as null, and their numbers read.
WITH stripped AS (
    SELECT line_id, annee, date_mutation, latitude, longitude, received_at,
           nullif(regexp_replace(COLUMNS([
               'id_mutation', 'nature_mutation', 'valeur_fonciere', 'code_commune', 'nom_commune',
               'code_departement', 'id_parcelle', 'lot1_numero', 'type_local', 'surface_reelle_bati'
           ]), $white_space, '', 'g'), ''),
           '[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM mutations
)
SELECT *, code_commune AS code_insee,
       repeat('0', 2 - length(code_departement)) || code_departement AS departement,
       date_trunc('month', date_mutation)::DATE AS mois,
       CASE WHEN type_local IN ('Appartement', 'Maison') THEN lower(type_local) END AS type_bien,
       CASE WHEN regexp_full_match(valeur_fonciere, number)
            THEN replace(valeur_fonciere, ',', '.')::DOUBLE END AS valeur,
       CASE WHEN regexp_full_match(surface_reelle_bati, number)
            THEN replace(surface_reelle_bati, ',', '.')::DOUBLE END AS surface,
       valeur / surface AS prix_m2,
       abs(latitude) <= 90 AND abs(longitude) <= 180 AS located
FROM stripped
