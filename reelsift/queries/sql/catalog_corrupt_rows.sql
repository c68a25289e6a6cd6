SELECT id, adult, budget, popularity FROM catalog_raw
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
