-- Fold = first eight hex digits of md5('42:' || id) mod 5.
SELECT DISTINCT delivery_id, (('0x' || substr(md5('42:' || delivery_id::VARCHAR), 1, 8))::BIGINT % 5)::INTEGER AS fold
FROM deliveries
