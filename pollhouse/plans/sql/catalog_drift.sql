WITH tenant_nodes AS (SELECT node_id FROM node_properties WHERE customer_name = 'AZUL')
SELECT 'node_not_catalogued' AS finding, node_id, NULL::BIGINT AS interface_id
FROM tenant_nodes ANTI JOIN node_catalog USING (node_id)
UNION
SELECT 'node_not_tenant', node_id, NULL
FROM node_catalog ANTI JOIN tenant_nodes USING (node_id)
UNION
SELECT 'node_never_sampled', node_id, NULL
FROM node_catalog ANTI JOIN response_samples USING (node_id)
UNION
SELECT 'interface_orphan', node_id, interface_id
FROM interface_catalog ANTI JOIN node_catalog USING (node_id)
UNION
SELECT 'interface_never_sampled', node_id, interface_id
FROM interface_catalog ANTI JOIN traffic_samples USING (interface_id)
UNION
SELECT 'interface_not_catalogued', node_id, interface_id
FROM traffic_samples
SEMI JOIN tenant_nodes USING (node_id)
ANTI JOIN interface_catalog USING (interface_id)
WHERE interface_id IS NOT NULL
UNION
SELECT 'interface_other_node', t.node_id, interface_id
FROM traffic_samples t JOIN interface_catalog c USING (interface_id)
WHERE t.node_id <> c.node_id
