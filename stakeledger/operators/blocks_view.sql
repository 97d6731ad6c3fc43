-- Ledger blocks in coins with formatted UTC time, earned rewards, earned fees and net reward.
-- Reads the tables of ledger_tables.sql.
SELECT height, round, producer, time, reward, funds, fees, burned_fees, earned_rewards, earned_fees, net_reward, valid_votes, voter_count FROM blocks_v
