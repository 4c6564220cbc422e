-- Valid sales with their price per square metre.
SELECT line_id, code_insee, annee, type_bien, valeur, surface, prix_m2 FROM $valid_sales
