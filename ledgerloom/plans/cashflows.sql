-- needs: irr_all_accounts, irr_total_portfolio, irr_total_funds, irr_total_shares, irr_total_privatepension, irr_per_company, irr_per_underlying
SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_all_accounts
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_total_portfolio
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_total_funds
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_total_shares
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_total_privatepension
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_per_company
UNION ALL SELECT entity_name, first_day_of_month, value, inflow, outflow FROM irr_per_underlying
