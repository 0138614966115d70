-- with: growth_rate
-- Current rows that grew from the previous row of their code.
SELECT geo_id, geo_name, year, evolution_rate FROM growth_rate WHERE evolution_rate > 0
