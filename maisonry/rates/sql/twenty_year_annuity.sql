-- The loan that 240 monthly payments of one euro pay off at a yearly rate taux.
if(taux = 0, 240, (1 - (1 + taux / 1200) ** -240) / (taux / 1200))
