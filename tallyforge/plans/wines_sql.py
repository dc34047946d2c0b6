"""DuckDB SQL equivalents of the wine queries that do not use a model."""

ASSEMBLE_FEATURES = """
SELECT sample_id, split_name, label,
       [fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
        free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, sulphates, alcohol,
        red] AS features
FROM wines WHERE len(list_filter(features, lambda value: isfinite(value))) = 13
"""

CLASS_DISTRIBUTION = """
SELECT label, count(*) AS n, n / sum(n) OVER () AS share
FROM wines WHERE split_name = 'train' GROUP BY label
"""

COMPLEMENT_CLASS_WEIGHTS = """
SELECT sample_id, label, 1 - count(*) OVER (PARTITION BY label) / count(*) OVER () AS weight
FROM wines WHERE split_name = 'train' AND label IN (0, 1)
"""
