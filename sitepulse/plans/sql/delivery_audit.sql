-- Offsets that no record has, and records beyond the first of their offset.
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS repeated
FROM site_messages
GROUP BY topic, kafka_partition
