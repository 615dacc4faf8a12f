-- Suppliers per category, canonical or not.
SELECT category, supplier_count,
       coalesce(category, '') IN
           ('Hardware', 'Consultoría', 'Limpieza', 'Catering', 'Mantenimiento', 'Librería')
           AS canonical
FROM dim_categories
