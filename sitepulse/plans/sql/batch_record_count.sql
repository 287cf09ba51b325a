-- Site message records per 5-second arrival batch.
SELECT to_timestamp(floor(epoch_us(kafka_ts) / 5000000) * 5) AS batch_start, count(*) AS records
FROM site_messages GROUP BY 1
