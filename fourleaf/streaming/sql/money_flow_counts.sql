-- uses: money_flow_network
SELECT src, dst, n_transactions FROM money_flow_network
