-- The payload text of every site message record.
SELECT value FROM site_messages
