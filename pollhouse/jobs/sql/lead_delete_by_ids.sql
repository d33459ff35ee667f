SELECT * FROM leads
WHERE lead_id NOT IN (SELECT lead_id FROM account_master WHERE lead_id IS NOT NULL)
