SELECT * FROM ({{coupon_active_users}}) JOIN coupon_rates USING (coupon_code)
