-- uses: spend_by_channel
SELECT * EXCLUDE (channel) FROM spend_by_channel WHERE channel = 'credit'
