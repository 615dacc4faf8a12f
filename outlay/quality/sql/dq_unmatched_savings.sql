-- Projections for a category that no supplier has.
SELECT rubros AS failing_value
FROM stage_savings
ANTI JOIN stage_suppliers ON upper(rubro) = upper(rubros)
