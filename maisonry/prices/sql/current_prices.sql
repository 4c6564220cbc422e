-- The whole-year median now in force per commune, year and type.
SELECT code_insee, annee, type_bien, prix_m2_median FROM $compact_prices WHERE trimestre IS NULL AND prix_m2_median > 0
