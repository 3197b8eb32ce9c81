SELECT tier, tier_level, above::DOUBLE AS above, up_to::DOUBLE AS up_to
FROM (VALUES ('BAJA', 0, '-infinity', '100'), ('MEDIA', 1, '100', '250'),
             ('ALTA', 2, '250', '400'), ('MUY ALTA', 3, '400', 'infinity')) AS bands(tier, tier_level, above, up_to)
