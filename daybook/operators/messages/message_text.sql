'Stats for ' || report_date
|| chr(10) || '•  Lifetime user total: ' || total
|| chr(10) || '•  Active snapshot stats :'
|| chr(10) || '   ○  Total Active Users: ' || total_active_users
|| chr(10) || '   ○  Total Active Trial Users without a coupon: ' || trials_without_coupon
|| chr(10) || '   ○  Total Active Trial Users with a coupon: ' || trials_with_coupon
