from starledger.cli import main

main()
