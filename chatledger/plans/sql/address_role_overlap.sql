-- Addresses that are both a sender and a recipient within one valid direction.
SELECT direction, masked_from_addr AS address FROM raw_messages
WHERE direction IN ('inbound', 'outbound') AND masked_from_addr IS NOT NULL
INTERSECT
SELECT direction, masked_addressees FROM raw_messages
WHERE direction IN ('inbound', 'outbound') AND masked_addressees IS NOT NULL
